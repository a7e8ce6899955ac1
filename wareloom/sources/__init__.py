"""Inputs: the staged project tables, the CRM extract and the landing area of
CSV objects (listing, routing, typed parsing, checksums, manifests)."""
