SELECT SDDOCO, SDLNID, SDLITM,
       CASE trim(SDLITM, ' ') WHEN 'ACTNTDEC' THEN $label_dec WHEN 'ACTNTANT' THEN $label_ant
            WHEN 'ACTNTCAB' THEN $label_cab END AS LIBELLE_EQUIPEMENT
FROM order_lines
