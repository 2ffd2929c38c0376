"""Training-data operators over tables of texts, web pages and conversations.

Each module holds one operator with its own interface; ``queries`` applies them to
the standard tables (``documents``, ``pages``, ``benchmark``, ``labels``).
"""
