"""DataFrame-to-DataFrame operators for patient-record analytics."""
