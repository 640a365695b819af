"""DataFrame -> DataFrame transforms over statement tables.

Every operator is lazy: it builds a plan and triggers no Spark action.
"""
