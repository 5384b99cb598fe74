"""Jobs: each function takes a SparkSession and the folder holding the tables,
reads what it needs and returns the job's result as a DataFrame. Jobs that
write (snapshots, RAW zone, published tables) write under a fresh folder in the
session's checkpoint root unless a location is given."""
