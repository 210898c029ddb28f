"""Column expressions shared by the operators: numbers, times and ordered scans."""
