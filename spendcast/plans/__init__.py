"""Jobs that orchestrate operators and models, write their outputs and report run results."""
