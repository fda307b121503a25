"""Resumable pipeline runs that execute multiple steps under one run number."""
