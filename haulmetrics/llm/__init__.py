"""Training-data preparation: operators that turn web pages, documents and
chats into clean, de-duplicated, tokenised and packed training input.

Each module holds one operator as functions over DataFrames, and a
``run_*(spark, data_dir)`` function that applies it to a whole table.
"""
