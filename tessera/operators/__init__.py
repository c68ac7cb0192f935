"""Generic DataFrame operators shared by the workloads."""
