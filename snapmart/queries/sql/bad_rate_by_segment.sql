SELECT ['product_tenure', 'product', 'tenure', 'all'][grouping(product, tenure) + 1] AS group_level,
    product, tenure, count(*) AS label_count, count(*) FILTER (label = 1) AS bad_count,
    avg(label) AS bad_rate,
    sum(loan_amt::DOUBLE * label) / nullif(sum(loan_amt::DOUBLE), 0) AS bad_amount_share
FROM labelled GROUP BY CUBE (product, tenure) HAVING count(*) > 0
