"""Analyses over bars and download logs, each a DataFrame -> DataFrame function."""
