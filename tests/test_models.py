"""Test the models against held-out outcomes, brute-force results and mathematical invariants."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from snapmart.functions import markov
from snapmart.functions.columns import array_literal
from snapmart.models import early_default, final_arrears
from snapmart.models.model_store import load_metrics
from snapmart.models.repayment_clusters import cluster_patterns
from snapmart.operators.panel import loan_months
from snapmart.operators.transitions import STATES
from snapmart.queries import models
from snapmart.queries.book import LoanBook
from snapmart.sources.files import Files
from snapmart.sources.scratch import materialize
from tests.comparison import query_duckdb, collect_rows
from tests.rows import collect_multiset, make_row, silver

CUTOFF = models.TRAINING_CUTOFF
JOIN_KEY = ["loan_id", "score_date"]

DEFAULT_EXAMPLES_SQL = """
    SELECT a.loan_id, a.snapshot_date AS score_date, b.snapshot_date AS known_on, a.mob,
        coalesce(a.dpd, 0) AS dpd, coalesce(b.dpd >= 30, false)::INTEGER AS truth
    FROM panel AS a JOIN panel AS b
    ON a.loan_id = b.loan_id AND b.snapshot_date = a.snapshot_date + INTERVAL 3 MONTH AND b.mob = 6
"""
ARREARS_EXAMPLES_SQL = """
    SELECT a.loan_id, a.snapshot_date AS score_date, b.snapshot_date AS known_on,
        least(greatest(b.overdue_amt::DOUBLE / a.loan_amt::DOUBLE, 0), 1) AS truth
    FROM panel AS a JOIN panel AS b
    ON a.loan_id = b.loan_id AND b.snapshot_date = a.snapshot_date + INTERVAL 4 MONTH AND b.mob = 10
    WHERE a.loan_amt > 0
"""
PATTERNS_SQL = """
    SELECT loan_id, string_agg(digit, '' ORDER BY mob) AS pattern
    FROM (
        SELECT loan_id, mob, least(greatest(max(installments_missed), 0), 6) AS digit
        FROM silver WHERE loan_id IS NOT NULL AND mob BETWEEN 1 AND 10 GROUP BY ALL
    )
    GROUP BY loan_id HAVING count(*) = 10
"""


def log_loss(y_true, y_prob):
    return -np.mean(np.log(np.where(y_true == 1, y_prob, 1 - y_prob)))


def roc_auc(y_true, y_score):
    margins = np.subtract.outer(
        y_score[y_true == 1].to_numpy(), y_score[y_true == 0].to_numpy()
    )
    return (np.sign(margins).mean() + 1) / 2


def join_with_expected(actual_df, expected, join_key):
    """Join the actual and expected rows in pandas, asserting a one-to-one match on the join key."""
    joined = actual_df.toPandas().merge(
        expected, on=join_key, how="outer", validate="1:1", indicator=True
    )
    assert set(joined["_merge"]) == {"both"}
    return joined


def test_early_default_model_outperforms_baselines(spark, sample_dir, tmp_path):
    examples = query_duckdb(DEFAULT_EXAMPLES_SQL, sample_dir)
    scored_df = models.early_default_model(spark, sample_dir, str(tmp_path))
    rows = join_with_expected(
        scored_df, examples[examples.score_date >= CUTOFF], JOIN_KEY
    )

    loss = log_loss(rows.truth, rows.probability)
    auc = roc_auc(rows.truth, rows.probability)
    assert (rows.label == rows.truth).all()
    assert loss <= 0.85 * log_loss(
        rows.truth, examples[examples.known_on <= CUTOFF].truth.mean()
    )
    assert auc >= roc_auc(rows.truth, rows.dpd)
    assert load_metrics(spark, str(tmp_path)) == pytest.approx(
        {"log_loss": loss, "auc": auc}
    )


def test_fit_is_stable_with_large_cell_counts(spark, sample_dir, tmp_path):
    examples_df = materialize(
        early_default.build_default_examples(LoanBook(spark, sample_dir).panel()), "x"
    )
    replicated_df = examples_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(2000)))
    )
    losses = []
    for name, train_df in {"few": examples_df, "many": replicated_df}.items():
        early_default.train(train_df, CUTOFF, str(tmp_path / name))
        scored_df = early_default.score(examples_df, str(tmp_path / name))
        losses.append(early_default.evaluate(scored_df)["log_loss"])
    assert losses[1] == pytest.approx(losses[0], rel=0.1)


def test_backtest_trains_on_labels_known_at_each_score_date(
    spark, sample_dir, tmp_path
):
    examples = query_duckdb(DEFAULT_EXAMPLES_SQL, sample_dir)
    expected = examples[examples.score_date.between(date(2023, 7, 1), date(2024, 9, 1))]
    rows = join_with_expected(
        models.default_model_backtest(spark, sample_dir, str(tmp_path)),
        expected,
        JOIN_KEY,
    )

    known_labels = {
        day: examples[examples.known_on <= day].truth for day in set(rows.score_date)
    }
    assert (rows.label == rows.truth).all()
    assert (
        rows.train_count == rows.score_date.map(lambda day: len(known_labels[day]))
    ).all()
    bad_rates = rows.score_date.map(lambda day: known_labels[day].mean())
    assert log_loss(rows.truth, rows.probability) <= 0.85 * log_loss(
        rows.truth, bad_rates
    )
    metrics = load_metrics(spark, str(tmp_path))
    for day, group in rows.groupby("score_date"):
        loss = pytest.approx(log_loss(group.truth, group.probability))
        assert metrics[day.isoformat()] == {"examples": len(group), "log_loss": loss}


def make_loans(product, loan_count, bad_count, score_date, label_date):
    """Yield rows for loans current at month 3; `bad_count` are two installments behind at month 6."""
    for i in range(loan_count):
        loan = {"loan_id": f"{product} {score_date} {i}", "product": product}
        yield make_row(**loan, installment_num=3, snapshot_date=score_date)
        yield make_row(
            **loan, snapshot_date=label_date, overdue_amt=200 * (i < bad_count)
        )


def test_learns_per_product_risk_only_from_known_labels(spark, tmp_path):
    bad_counts = {
        "education": 6,
        "small_business": 15,
        None: 24,
        **{f"rare {n}": 10 for n in range(40)},
    }
    train_rows = [
        r
        for name in bad_counts
        for r in make_loans(name, 40, bad_counts[name], "2023-02-01", "2023-05-01")
    ]
    products = ["education", "new", "small_business", None]
    test_rows = [
        r for name in products for r in make_loans(name, 1, 0, CUTOFF, "2024-04-01")
    ]
    late_label_rows = list(make_loans("new", 50, 50, "2023-12-01", "2024-03-01"))

    def collect_probabilities(scored_df):
        probability_by_loan = dict(
            collect_rows(scored_df.select("loan_id", "probability"))
        )
        return [probability_by_loan[f"{name} {CUTOFF} 0"] for name in products]

    def build_examples(*rows):
        return early_default.build_default_examples(loan_months(silver(spark, *rows)))

    early_default.train(build_examples(*train_rows), CUTOFF, str(tmp_path))
    saved_model_probs = collect_probabilities(
        early_default.score(build_examples(*test_rows), str(tmp_path))
    )
    assert (np.diff(saved_model_probs) > 0.05).all()
    backtest_probs = collect_probabilities(
        early_default.backtest(
            build_examples(*train_rows, *test_rows, *late_label_rows), [CUTOFF]
        )
    )
    assert backtest_probs == pytest.approx(saved_model_probs)


def test_predictions_do_not_leak_future_data(spark, odd_dir):
    panel_df = materialize(LoanBook(spark, odd_dir).panel(), "panel")
    is_future = F.col("snapshot_date") > F.lit(CUTOFF)
    value_cols = (
        "due_amt",
        "paid_amt",
        "overdue_amt",
        "balance",
        "installments_missed",
        "dpd",
    )
    perturbed_df = panel_df.withColumns(
        {name: F.when(is_future, 99).otherwise(F.col(name)) for name in value_cols}
    )

    def collect_scores_and_features(df):
        scored_df = early_default.backtest(
            early_default.build_default_examples(df), [CUTOFF]
        )
        arrears_df = final_arrears.build_arrears_examples(df).where(
            F.col("score_date") <= F.lit(CUTOFF)
        )
        return (
            collect_multiset(scored_df.select("loan_id", F.round("probability", 6))),
            collect_multiset(
                arrears_df.select("loan_id", F.col("predictors").cast("string"))
            ),
        )

    baseline = collect_scores_and_features(panel_df)
    assert all(baseline)
    assert collect_scores_and_features(perturbed_df) == baseline


def test_training_handles_no_positive_labels(spark, odd_dir, tmp_path):
    examples_df = early_default.build_default_examples(LoanBook(spark, odd_dir).panel())
    negatives_df = materialize(examples_df.where("label = 0"), "goods")
    assert set(
        collect_multiset(early_default.backtest(negatives_df, [CUTOFF]), "probability")
    ) == {(0.5,)}

    path = str(tmp_path / "model")
    early_default.train(negatives_df, CUTOFF, path)
    model_card = Files(spark, path).read_json(f"{path}/card.json")
    assert (model_card["label_def"], model_card["training_cutoff"]) == (
        "30dpd_6mob",
        "2024-01-01",
    )
    assert (
        early_default.score(negatives_df, path)
        .toPandas()
        .probability.between(0, 0.5, "neither")
        .all()
    )


def test_point_in_time_scores_match_retrospective_scores(spark, odd_dir, tmp_path):
    panel_df = materialize(LoanBook(spark, odd_dir).panel(), "panel")
    path = str(tmp_path / "model")
    as_of_df = panel_df.where(F.col("snapshot_date") <= F.lit(CUTOFF))
    early_default.train(early_default.build_default_examples(as_of_df), CUTOFF, path)

    as_of_scores = early_default.score(
        early_default.select_loans_to_score(as_of_df, CUTOFF), path
    ).toPandas()
    retrospective_scores = early_default.score(
        early_default.build_default_examples(panel_df), path
    ).toPandas()
    joined = as_of_scores.merge(retrospective_scores, on=JOIN_KEY)
    expected = query_duckdb(DEFAULT_EXAMPLES_SQL, odd_dir).query(
        "score_date == @CUTOFF & mob == 3"
    )
    assert sorted(joined.loan_id) == sorted(expected.loan_id) != []
    assert (joined.probability_x == joined.probability_y).all()


def test_scores_every_loan_three_months_before_label_date(spark, sample_dir):
    eligible_loans = query_duckdb(
        """SELECT loan_id, snapshot_date AS score_date, overdue_amt > 0 AS behind
        FROM panel WHERE snapshot_date = DATE '2024-12-01' AND mob = 3""",
        sample_dir,
    )
    rows = join_with_expected(
        models.upcoming_default_scores(spark, sample_dir), eligible_loans, JOIN_KEY
    )
    assert (
        rows[rows.behind].probability.mean() > 2 * rows[~rows.behind].probability.mean()
    )


def test_final_arrears_model_outperforms_mean_baseline(spark, sample_dir, tmp_path):
    examples = query_duckdb(ARREARS_EXAMPLES_SQL, sample_dir)
    predictions_df = models.final_arrears_model(spark, sample_dir, str(tmp_path))
    rows = join_with_expected(
        predictions_df, examples[examples.score_date >= CUTOFF], JOIN_KEY
    )

    def compute_rmse(prediction):
        return np.sqrt(np.mean((rows.truth - prediction) ** 2))

    training_mean = examples[examples.known_on <= CUTOFF].truth.mean()
    assert compute_rmse(rows.predicted_share) <= 0.6 * compute_rmse(training_mean)
    reported_rmse = load_metrics(spark, str(tmp_path))["root_mean_squared_error"]
    assert reported_rmse == pytest.approx(compute_rmse(rows.predicted_share))


def test_invalid_values_do_not_drop_examples(spark, odd_dir):
    default_examples = query_duckdb(DEFAULT_EXAMPLES_SQL, odd_dir).query(
        "score_date >= @CUTOFF"
    )
    rows = join_with_expected(
        models.early_default_model(spark, odd_dir), default_examples, JOIN_KEY
    )
    assert rows.probability.between(0, 1, "neither").all()

    arrears_examples = query_duckdb(ARREARS_EXAMPLES_SQL, odd_dir).query(
        "score_date >= @CUTOFF"
    )
    rows = join_with_expected(
        models.final_arrears_model(spark, odd_dir), arrears_examples, JOIN_KEY
    )
    assert rows.predicted_share.between(0, 1).all()
    assert np.allclose(rows.actual_share, rows.truth)


def test_default_probabilities_match_transition_matrix_power(spark, data_dir):
    transitions = query_duckdb(
        "SELECT product, from_bucket, to_bucket FROM moves", data_dir
    )
    default_idx, expected = STATES.index("90+"), []
    for product, group in transitions.groupby("product", dropna=False):
        crosstab = pd.crosstab(group.from_bucket, group.to_bucket)
        counts = crosstab.reindex(index=STATES, columns=STATES, fill_value=0).to_numpy()
        totals = counts.sum(axis=1)
        transition_matrix = counts / np.maximum(totals, 1)[:, None]
        transition_matrix[default_idx] = np.eye(len(STATES))[default_idx]
        probabilities = np.linalg.matrix_power(transition_matrix, 2**20)[:, default_idx]
        expected += [
            (product, *entry)
            for entry in zip(STATES, totals, probabilities)
            if entry[1]
        ]

    rows = join_with_expected(
        models.eventual_default_probability(spark, data_dir),
        pd.DataFrame(expected, columns=["product", "bucket", "moves", "chance"]),
        ["product", "bucket"],
    )
    assert (rows.move_count == rows.moves).all()
    assert np.allclose(rows.probability, rows.chance, rtol=1e-9, atol=0)


def test_hitting_probability_is_zero_from_closed_class_without_target(spark):
    transition_counts = [[2, 1, 0, 1], [0, 0, 5, 0], [0, 3, 1, 0], [0, 0, 0, 0]]
    probabilities = markov.hitting_probabilities(
        array_literal(transition_counts, "array<array<double>>"), 3, [0, 1, 2]
    )
    assert spark.range(1).select(probabilities).first()[0] == [0.5, 0.0, 0.0, 1.0]


def test_vintage_factors_reproduce_marginal_totals(spark, data_dir):
    cells = query_duckdb(
        """SELECT date_trunc('month', loan_start_date)::DATE AS vintage, mob, count(*) AS months,
            count(*) FILTER (dpd >= 30) AS bad
        FROM panel WHERE loan_start_date IS NOT NULL AND mob BETWEEN 1 AND 10 GROUP BY ALL""",
        data_dir,
    )
    rows = join_with_expected(
        models.vintage_quality_factors(spark, data_dir), cells, ["vintage", "mob"]
    )
    assert np.array_equal(rows[["loan_months", "bad_count"]], rows[["months", "bad"]])
    assert np.allclose(
        rows.fitted_bad, rows.months * rows.vintage_factor * rows.mob_rate
    )
    assert np.average(rows.vintage_factor, weights=rows.months) == pytest.approx(
        1, rel=1e-3
    )
    for group_col, factor_col in (("vintage", "vintage_factor"), ("mob", "mob_rate")):
        groups = rows.groupby(group_col)
        assert np.allclose(groups.fitted_bad.sum(), groups.bad.sum(), rtol=1e-3)
        assert (groups[factor_col].nunique() == 1).all()


def test_assigns_each_loan_to_nearest_centroid(spark, data_dir):
    clusters_df = models.repayment_pattern_clusters(spark, data_dir)
    rows = join_with_expected(
        clusters_df, query_duckdb(PATTERNS_SQL, data_dir), ["loan_id", "pattern"]
    )
    features = pd.DataFrame([list(map(int, pattern)) for pattern in rows.pattern])

    def compute_squared_distances(cluster_ids):
        return ((features - features.groupby(cluster_ids).transform("mean")) ** 2).sum(
            axis=1
        )

    centroids = features.groupby(rows.cluster_id).mean().to_numpy()
    assert set(rows.cluster_id) == {0, 1, 2, 3}
    assert np.allclose(rows.distance, compute_squared_distances(rows.cluster_id))
    assert np.allclose(
        rows.distance, ((features.to_numpy()[:, None] - centroids) ** 2).sum(2).min(1)
    )
    assert (
        rows.distance.sum()
        <= compute_squared_distances(features[5].clip(upper=3).to_numpy()).sum()
    )


@pytest.mark.parametrize("count", [1, 3, 6])
def test_clusters_are_populated_when_patterns_match_at_label_month(spark, count):
    patterns = [(f"L{i}", f"{i}000000000") for i in range(count)]
    clustering = cluster_patterns(
        spark.createDataFrame(patterns, "loan_id string, pattern string")
    )
    cluster_sizes = {
        (cluster.cluster_id,): cluster.size for cluster in clustering.groups.collect()
    }
    assert len(cluster_sizes) == min(count, 4)
    assert collect_multiset(clustering.loans, "cluster_id") == cluster_sizes


@pytest.mark.parametrize(
    "query",
    [
        models.eventual_default_probability,
        models.vintage_quality_factors,
        models.early_default_model,
        models.default_model_backtest,
        models.upcoming_default_scores,
        models.final_arrears_model,
        models.repayment_pattern_clusters,
    ],
)
def test_empty_loan_book_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
