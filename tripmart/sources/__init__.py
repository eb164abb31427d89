"""Readers for raw trip files, the zone lookup and the load-audit history."""
