"""The four workloads, each a set of DataFrame functions and table-level runners."""
