{{field_lookup}}
