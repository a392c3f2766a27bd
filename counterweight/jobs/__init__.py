"""End-to-end exposure jobs that read raw files and write cubes and reports.

They take the same arguments as the queries in ``counterweight.plans``.
"""
