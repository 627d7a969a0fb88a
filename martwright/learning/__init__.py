"""Models trained with Spark MLlib.

Each model first aggregates training rows with identical features into weighted cells, in one pass
over the data. The solver then iterates over the cells, whose count barely grows with the input.
"""
