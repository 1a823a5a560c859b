"""nextword: a trigram next-word knowledge base built with Spark DataFrames."""
