"""DataFrame -> DataFrame operators. They run unchanged on batch and streaming inputs
unless a docstring says otherwise."""
