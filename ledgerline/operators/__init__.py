"""Generic DataFrame operators the banking jobs are configured from."""
