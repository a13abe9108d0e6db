"""Operators that prepare text for language-model training.

Each module holds one operator on a DataFrame of documents, pages, benchmark items or
conversations; ``orderlens.llm.jobs`` applies them to the tables of a data folder.
"""
