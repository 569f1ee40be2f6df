"""Training-data operators over a table of documents, embeddings or chats.

Each module holds one operator and the ready-to-run query that applies it to a
whole table set. Nothing else in the library imports this package.
"""
