SELECT * FROM capture
