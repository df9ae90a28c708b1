"""Column expressions shared by the operators: flow table, JSON fields, times, series names, scans."""
