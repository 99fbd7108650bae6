"""Readers: raw landings, bronze histories, the staff endpoint and the source database."""
