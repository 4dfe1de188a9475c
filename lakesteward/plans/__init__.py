"""Jobs that orchestrate operators and perform writes, moves and deletes. Each is safe to rerun if interrupted."""
