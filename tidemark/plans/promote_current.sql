-- Each state's latest release coded against its previous one; all current.
SELECT partitioned, id, change_from, change_to, actual FROM ({{historize}}) WHERE actual
