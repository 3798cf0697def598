"""The election analyses, each a function from input DataFrames to a
DataFrame, plus the batch jobs that store their products."""
