SELECT * FROM netted_edges
