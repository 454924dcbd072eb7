"""DataFrame-to-DataFrame operators.

Stateless operators accept batch and streaming DataFrames alike; aggregates and rankings are
written once and reused by the batch plans and inside streaming ``foreachBatch`` sinks.
"""
