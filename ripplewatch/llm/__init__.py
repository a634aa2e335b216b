"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface and, below it, the
named job that applies it to the tables of a data folder. Nothing outside this
package imports it.
"""
