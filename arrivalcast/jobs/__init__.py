"""Jobs run by the CLI that read inputs, validate data, report results and write outputs."""
