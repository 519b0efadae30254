"""Main text extraction from web pages, using gradient-boosted trees to classify DOM nodes.

`dom` parses pages, `features` computes node features, `boosting` scores the nodes, and `extraction` contains
the Spark jobs and decoding. `layouts` provides training pages when no annotated data is available.
"""
