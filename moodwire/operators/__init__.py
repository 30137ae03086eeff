"""DataFrame -> DataFrame steps. Each works the same on a batch and on a streaming DataFrame
unless its docstring says otherwise."""
