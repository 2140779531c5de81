"""Readers for the ERP tables, the committed change log and the job outputs."""
