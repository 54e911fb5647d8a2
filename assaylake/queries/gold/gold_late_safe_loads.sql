SELECT * FROM pooled
