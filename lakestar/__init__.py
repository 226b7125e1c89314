"""Lakestar: a medallion warehouse over a catalogue of machine-learning models and datasets.

``functions`` builds column expressions, ``operators`` transforms DataFrames, ``sources`` reads and writes storage,
``plans`` composes them into the warehouse's tables and reports, ``streaming`` updates tables incrementally from
streams, and ``queries`` runs each job on a directory of input tables. The optional ``llm`` prepares training data.
"""

__version__ = "0.1.0"
