"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator with its general interface and, below it, the query that
applies the operator to the delivered tables. Nothing else in the library imports this
package.
"""
