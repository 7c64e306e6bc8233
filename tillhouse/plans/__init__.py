"""Jobs that compose operators, sources and sinks into loads, quality gates and maintenance tasks."""
