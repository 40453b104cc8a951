"""The named jobs of the clinical store: loads, reports, audits and workflows."""
