"""Readers and writers for the tables, files, topic and database the jobs use."""
