"""Readers and writers for raw extracts, landed CSV feeds, remittance files, stored tables and exports."""
