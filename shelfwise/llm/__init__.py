"""Operations for preparing language-model training text.

Each module holds one operator with its own general interface and, at its end,
the job that applies it to the tables ``documents``, ``labels`` or
``embeddings`` of a folder. Nothing else in the library imports this package.
"""
