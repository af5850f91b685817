"""Whole jobs composed from operators.

Each public function takes a session and the folder holding the tables and
returns the job's result as a DataFrame; writing jobs take their target paths.
"""
