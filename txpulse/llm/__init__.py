"""Operators that prepare a text corpus for language-model training.

Each module holds one operator; :mod:`txpulse.llm.jobs` applies them to the
``documents`` table of a data folder.  Every operator returns a DataFrame, keeps
all rows of its input, and gives a defined result for null and empty texts.
"""
