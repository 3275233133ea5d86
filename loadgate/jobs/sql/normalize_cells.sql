SELECT * FROM clean_trees
