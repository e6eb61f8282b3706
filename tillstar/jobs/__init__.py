"""Jobs that read and write stored tables. Each takes its paths as arguments and is safe to rerun."""
