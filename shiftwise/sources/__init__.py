"""Reading and writing the stored tables and timesheet CSV files."""
