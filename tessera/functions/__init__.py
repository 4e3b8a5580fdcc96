"""Column expressions shared by the jobs: text, geography, money and time."""
