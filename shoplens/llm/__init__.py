"""Training-data operators: counting, de-duplicating, scoring, cleaning, mixing and sharding text.

Each module holds one operator with its own general interface; ``jobs`` applies them to the
tables of a corpus folder.
"""
