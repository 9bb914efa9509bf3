"""Writers for landed envelopes and rejected records."""
