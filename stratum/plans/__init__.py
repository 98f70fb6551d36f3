"""Runnable jobs: each reads the stored input tables under a root folder and
returns the result as a DataFrame (after writing any table the job stores).
"""
