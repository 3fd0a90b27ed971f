"""Jobs that orchestrate the operators and write their outputs."""
