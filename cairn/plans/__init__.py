"""Analyses over the domain tables: one function per question, each taking (spark, base_dir, ...)."""
