"""Column expressions and settings shared by the operators: the event preset,
keyed draws, white-space and word handling, size-checked broadcasts, input spreading
and file-system checks."""
