"""Jobs that turn crawled text into language-model training data.

Each module holds one operator with a general interface.  ``jobs`` applies
them to the tables of a folder.  Nothing else in the library imports this
subpackage.
"""
