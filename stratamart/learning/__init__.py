"""Models trained on the star schema. Features are aggregated in Spark, and scoring uses column expressions."""
