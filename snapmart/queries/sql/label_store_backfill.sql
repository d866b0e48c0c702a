SELECT * FROM label_store
