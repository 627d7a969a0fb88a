"""Fraud detection on referee data: shared mobiles, proposal rings and entity resolution."""
