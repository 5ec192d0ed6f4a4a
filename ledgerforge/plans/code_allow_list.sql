SELECT * FROM order_lines WHERE trim(upper(SDDCTO), ' ') IN ('DV', 'TF') AND trim(SDLITM, ' ') IN ('ACTNTDEC', 'ACTNTANT', 'ACTNTCAB')
