"""Hospital activity and cohort coverage of hospital patients.

The activity types are ``apc`` (admitted), ``op`` (outpatient) and ``ae`` (emergency). Each distinct
non-null identifier counts as one patient, using exact matching.
"""
