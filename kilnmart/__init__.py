"""Loading a handmade-goods marketplace warehouse and keeping its monthly
customer report current, as Spark jobs over Parquet."""
