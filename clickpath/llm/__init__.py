"""Operators for building a text corpus to train language models on.

Each module holds one operator with a general interface; ``queries`` applies
them to the tables of a data folder. Nothing else in the library imports this
package.
"""
