"""Reports for investigators and operators, implemented as DataFrame transformations."""
