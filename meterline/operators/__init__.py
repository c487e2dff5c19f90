"""DataFrame -> DataFrame operators: enrichment, metrics, serving reads,
profiles and trends. They work on batch and streaming input alike unless a
docstring says otherwise."""
