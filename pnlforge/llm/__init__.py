"""Operations of a training-data pipeline over tables of documents and pages.

Each module holds one operator as a function from DataFrame to DataFrame, and a
thin query of ``(spark, root)`` that applies it to the whole landed table.
"""
