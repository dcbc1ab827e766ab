"""Row-level column expressions.

Building an expression takes many JVM calls, so large static expressions are cached; a streaming query would otherwise
rebuild them for every micro-batch.
"""
