"""Report plans: each function turns a run context into the DataFrame of one report."""
