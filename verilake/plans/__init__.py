"""Multi-step jobs built from the operators: guarded loads, rule runs, scenario runs, suites."""
